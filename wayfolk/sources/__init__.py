"""Readers for warehouse tables and writers for job outputs."""

from wayfolk.sources.outputs import Outputs
from wayfolk.sources.warehouse import BookingLogs, DataDir, Warehouse

__all__ = ["BookingLogs", "DataDir", "Outputs", "Warehouse"]
