"""DataFrame → DataFrame operators over the ad log and its side tables."""
