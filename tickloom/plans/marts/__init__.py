"""Build staging views, marts, sheets and report messages from the raw tables."""
