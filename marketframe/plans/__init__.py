"""Batch jobs that compose operators into loads, backtests and exports."""
