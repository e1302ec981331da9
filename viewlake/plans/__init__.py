"""Batch jobs, with one package per layer. Each package's ``queries`` module runs its jobs on a directory of tables."""
