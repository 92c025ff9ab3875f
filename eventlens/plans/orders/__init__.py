"""Order payment status and timeout tracking."""
