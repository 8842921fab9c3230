"""Query and change operators over a `Database`."""
