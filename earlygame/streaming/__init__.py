"""Incrementally updated tables that tolerate out-of-order logs and restarts."""
