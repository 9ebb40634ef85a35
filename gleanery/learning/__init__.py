"""Models trained on catalog text to cover cases that the hand-written rules miss."""
