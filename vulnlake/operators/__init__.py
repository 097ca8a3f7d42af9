"""DataFrame -> DataFrame operators over the catalog layers."""
