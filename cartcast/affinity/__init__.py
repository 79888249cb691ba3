"""Affinity analysis: product associations, recommendations and shopper similarity."""
