"""Tables updated incrementally as the feed adds, revises and withdraws events."""
