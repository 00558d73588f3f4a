"""Clean and analyse JSON health reports with overlapping daily histories using Apache Spark."""

from daychain.functions.dates import Lookback
from daychain.functions.payload import Layout
from daychain.session import build_session

__all__ = ["Layout", "Lookback", "build_session"]
