"""Log readers and table writers."""
