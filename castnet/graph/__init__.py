"""Graph analytics on the performer network, where edges connect performers who share videos."""
