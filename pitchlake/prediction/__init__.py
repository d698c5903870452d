"""Predictive models for match outcomes and expected threat (xT)."""
