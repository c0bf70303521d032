r"""Pre-tokenization for byte-level BPE, without a regular expression.

The token boundaries are the same as those produced by the standard pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character class maps to a transition function of a small finite automaton. Composition is
associative, so a prefix scan gives the state after every character without a loop over the text.
A lookup on the previous, current and next state then determines whether a character starts a token.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import binary_array, flatten_bytes, concat_ranges
from tillstream.llm.characters import BLANK, DIGIT, SYMBOL, build_class_table, decode

# Additional classes for the characters that appear literally in the pattern.
_SPACE, _APOSTROPHE, _ENDING, _R_OR_V, _E, _L = range(4, 10)
_EXPLICIT_CHAR_CLASSES = {
    " ": _SPACE,
    "'": _APOSTROPHE,
    "stmd": _ENDING,
    "rv": _R_OR_V,
    "e": _E,
    "l": _L,
}
_CLASSES = range(10)

# _CLOSED is both the initial state and the state after a complete contraction.
_STATES = range(9)
_CLOSED, _WORD, _NUMBER, _SYMBOLS, _AT_SPACE, _AT_BLANK, _QUOTE, _QUOTE_RV, _QUOTE_L = (
    _STATES
)
_CONTRACTION_TRANSITIONS = {
    (_QUOTE, _ENDING): _CLOSED,
    (_QUOTE, _R_OR_V): _QUOTE_RV,
    (_QUOTE, _L): _QUOTE_L,
    (_QUOTE_RV, _E): _CLOSED,
    (_QUOTE_L, _L): _CLOSED,
}
_DEFAULT_TRANSITIONS = {
    SYMBOL: _SYMBOLS,
    DIGIT: _NUMBER,
    _SPACE: _AT_SPACE,
    BLANK: _AT_BLANK,
}
# Maps each state to the previous states whose pre-token it continues.
_CONTINUATION_STATES = {
    _CLOSED: (_QUOTE, _QUOTE_RV, _QUOTE_L),
    _WORD: (_AT_SPACE, _WORD, _QUOTE_RV, _QUOTE_L),
    _NUMBER: (_AT_SPACE, _NUMBER),
    _SYMBOLS: (_AT_SPACE, _SYMBOLS, _QUOTE),
    _QUOTE: (),
}


def _next_state(state: int, char_class: int) -> int:
    if char_class == _APOSTROPHE:
        return _SYMBOLS if state in _CONTINUATION_STATES[_SYMBOLS] else _QUOTE
    if char_class in _DEFAULT_TRANSITIONS:
        return _DEFAULT_TRANSITIONS[char_class]
    return _CONTRACTION_TRANSITIONS.get((state, char_class), _WORD)


def _is_boundary(prev_state: int, state: int, next_state: int) -> bool:
    whitespace_states = (_AT_SPACE, _AT_BLANK)
    if state in whitespace_states:
        return (
            prev_state not in whitespace_states or next_state not in whitespace_states
        )
    if state in (_QUOTE_RV, _QUOTE_L):
        return next_state != _CLOSED
    return prev_state not in _CONTINUATION_STATES[state]


def _build_transition_tables() -> tuple[np.ndarray, np.ndarray]:
    """Enumerate all composed transitions; return each class's function id and the composition table.

    The constant function that always returns a given state has that state's number as its id.
    """
    transitions = [
        tuple(_next_state(state, char_class) for state in _STATES)
        for char_class in _CLASSES
    ]
    functions = list(
        dict.fromkeys([(state,) * len(_STATES) for state in _STATES] + transitions)
    )

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    while new_functions := {
        compose(*pair) for pair in product(functions, transitions)
    } - set(functions):
        functions += sorted(new_functions)
    table = [
        [functions.index(compose(first, second)) for second in functions]
        for first in functions
    ]
    return np.array([functions.index(fn) for fn in transitions], np.uint8), np.array(
        table, np.uint8
    )


_TRANSITIONS, _PRODUCTS = _build_transition_tables()
_BOUNDARY_TABLE = np.array(
    [_is_boundary(*states) for states in product(_STATES, repeat=3)]
)


def _compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _PRODUCTS.take(first * np.uint16(len(_PRODUCTS)) + second)


def _scan_states(code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Compute the state after each character with a doubling prefix scan over the transitions.

    Once a composition is constant, it identifies a state and no longer depends on earlier
    characters, so after the first step only the few unresolved positions are updated.
    """
    class_table = build_class_table(code_points)
    for characters, char_class in _EXPLICIT_CHAR_CLASSES.items():
        class_table[list(characters.encode())] = char_class
    composed = _TRANSITIONS[class_table].take(code_points)
    composed[text_starts] = _PRODUCTS[_CLOSED, composed[text_starts]]
    composed[1:] = _compose(composed[:-1], composed[1:])
    unresolved = np.flatnonzero(composed >= len(_STATES))
    stride = 2
    while len(unresolved):
        composed[unresolved] = _compose(
            composed[unresolved - stride], composed[unresolved]
        )
        unresolved = unresolved[composed[unresolved] >= len(_STATES)]
        stride = 2 * stride
    return composed


def _find_special_token_spans(
    data: bytes, text_bounds: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return non-overlapping special token spans within each text, matching leftmost-longest."""
    matches = []
    for token in special_tokens:
        start = data.find(token)
        while start >= 0:
            if (
                start + len(token)
                <= text_bounds[text_bounds.searchsorted(start, "right")]
            ):
                matches.append((start, start + len(token)))
            start = data.find(token, start + 1)
    spans = []
    for start, end in sorted(matches, key=lambda span: (span[0], -span[1])):
        if not spans or start >= spans[-1][1]:
            spans.append((start, end))
    return np.array(spans, np.int64).reshape(-1, 2)


def split_pretokens(
    texts: pa.Array, special_tokens: Sequence[bytes] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pre-tokens, returning a flat array of byte slices and per-text bounds.

    Each of ``special_tokens`` is one pre-token, and the text on either side is split independently.
    """
    data, text_bounds = flatten_bytes(texts)
    code_points, byte_offsets = decode(data)
    spans = byte_offsets.searchsorted(
        _find_special_token_spans(data.tobytes(), text_bounds, special_tokens)
    )
    segment_bounds = np.union1d(byte_offsets.searchsorted(text_bounds), spans)

    states = _scan_states(code_points, segment_bounds[:-1])
    next_states = np.roll(states, -1)
    next_states[segment_bounds[1:] - 1] = _AT_BLANK
    base = np.uint16(len(_STATES))
    is_boundary = np.append(
        _BOUNDARY_TABLE.take((np.roll(states, 1) * base + states) * base + next_states),
        True,
    )
    is_boundary[concat_ranges(spans[:, 0], spans[:, 1] - spans[:, 0])] = False
    is_boundary[segment_bounds] = True

    token_bounds = byte_offsets[np.flatnonzero(is_boundary)]
    return binary_array(data, token_bounds), token_bounds.searchsorted(text_bounds)
