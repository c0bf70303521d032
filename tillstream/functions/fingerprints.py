"""Message fingerprints: the ``raw_ref_id`` that links a history row to its landing record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.times import HISTORY_TIME_FORMAT
from tillstream.functions.values import NULL_ID


def offset_fingerprint() -> Column:
    """Return the MD5 of topic, partition, offset and payload, independent of other rows."""
    # Without offsets, identical payments would be treated as the same message.
    missing_offset_error = F.raise_error(
        "A landed row has no offset; curate the older layout as legacy."
    )
    offset = F.coalesce("source_offset", missing_offset_error)
    return F.md5(
        F.concat_ws(
            "_", "source_topic", "source_partition", offset, _payload_or_default()
        )
    )


def numbered_fingerprint(sequence_col: str) -> Column:
    """Return the MD5 of sequence number, topic, payload and landing time for rows without offsets.

    The timestamp has six fractional digits, or none if it falls on a whole second.
    """
    with_micros = F.date_format("landed_at", f"{HISTORY_TIME_FORMAT}.SSSSSS")
    landed_at_text = F.replace(with_micros, F.lit(".000000"), F.lit(""))
    return F.md5(
        F.concat_ws(
            "_", sequence_col, "source_topic", _payload_or_default(), landed_at_text
        )
    )


def _payload_or_default() -> Column:
    return F.coalesce("raw_payload", F.lit(NULL_ID))
