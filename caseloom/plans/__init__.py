"""Restartable batch jobs that compose the operators and persist their output."""
