"""Record linkage for matching addresses and properties across sites, spelling variants and relistings."""
