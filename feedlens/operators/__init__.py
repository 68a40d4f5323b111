"""Reusable DataFrame operators: post handling, top-k, sampling, graph."""
