"""Statistics on earthquake location, timing and magnitude."""
