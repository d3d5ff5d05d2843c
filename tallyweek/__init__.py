"""Weekly affiliate and channel marketing analytics on PySpark."""

from tallyweek.session import build_session

__all__ = ["build_session"]
