"""Fitted models: robust betas, sector clusters, signal weights, forecasts and headline sentiment."""
