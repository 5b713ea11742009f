"""Multi-step load and report workflows that can be resumed after an interruption at any point."""
