"""Port call, voyage and port network analytics."""
