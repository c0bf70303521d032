"""Re-runnable batch jobs that read from and write to storage directories."""
