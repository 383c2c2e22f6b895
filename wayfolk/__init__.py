"""Customer segmentation and perk targeting for travel booking logs, on Spark."""

from wayfolk.session import build_session
from wayfolk.settings import Settings

__all__ = ["Settings", "build_session"]
