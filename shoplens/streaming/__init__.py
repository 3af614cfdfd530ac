"""Incremental refresh of cleaned orders from batches of newly loaded rows."""

from shoplens.streaming.order_refresh import OrderRefresh, refresh_orders

__all__ = ["OrderRefresh", "refresh_orders"]
