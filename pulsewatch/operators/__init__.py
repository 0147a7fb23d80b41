"""DataFrame-to-DataFrame operators over heartbeat and status logs."""
