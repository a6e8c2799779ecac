"""Find out which organizations, people, places and products a news feed mentions most."""

__version__ = "0.1.0"
