"""Interfaces for pluggable models, and offline baselines that let every job run without a real model."""
