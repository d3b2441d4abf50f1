"""Reusable distributed operators the jobs are composed from."""
