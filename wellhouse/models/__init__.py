"""Models that fill gaps in the registry and look ahead: trained and applied where the data lies."""
