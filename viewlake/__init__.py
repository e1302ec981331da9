"""Behaviour analytics for a video-streaming service, from raw JSON events to dashboard panels."""

__version__ = "0.1.0"
