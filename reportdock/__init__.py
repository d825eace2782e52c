"""Spark jobs that keep a table and an archive of broker research reports complete and current."""

from reportdock.session import build_session
from reportdock.settings import Settings
from reportdock.workspace import Workspace

__all__ = ["Settings", "Workspace", "build_session"]
