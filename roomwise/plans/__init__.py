"""Runnable jobs: each reads the service's tables from a base location and returns or writes results."""
