"""DataFrame-to-DataFrame transforms; none of them reads or writes storage."""
