"""Migration support for the legacy SQL loader: its exact behaviour and existing tables."""
