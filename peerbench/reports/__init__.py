"""Report tables for the programme director's dashboard. None contains names or emails."""
