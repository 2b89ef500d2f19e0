"""Analyses beyond the standard reports: visits, pages, funnels, audience and channels."""
