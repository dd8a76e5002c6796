"""Runnable jobs: each reads source tables and returns or writes DataFrames."""
