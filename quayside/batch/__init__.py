"""Manual and scheduled batch jobs that write their output to a lake."""
