"""Reusable DataFrame -> DataFrame operators shared by the jobs in ``vidtally.plans``."""
