"""Runnable jobs: each reads the raw tables of a data folder and runs one report, model or load."""
