"""Parse raw responses, feeds, pages and messages into typed rows, with a reason for every rejected record."""
