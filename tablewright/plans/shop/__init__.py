"""Jobs that load, generate, query and update the shop tables."""
