"""Reconciliation of order payments against payment provider receipts."""
