"""Jobs on flower measurements."""
