"""Match graph algorithms: edge construction, clustering, paths and bridge detection."""
