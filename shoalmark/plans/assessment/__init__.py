"""Summaries of posterior draws from stock assessment models."""
