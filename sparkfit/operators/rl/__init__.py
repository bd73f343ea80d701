"""Reinforcement learning from logged steps.

A log has one row per ``episode_id`` and step ``t``. Steps may be missing or duplicated, and the
data may be heavily skewed towards a single run or episode.
"""
