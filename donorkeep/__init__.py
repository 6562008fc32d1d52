"""Retention and churn analytics for blood banks, built on PySpark."""

from donorkeep.workbook import Workbook

__all__ = ["Workbook"]
