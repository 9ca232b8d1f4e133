"""History and trend analyses that combine the snapshot with the risk and action change feeds."""
