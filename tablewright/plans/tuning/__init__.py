"""Shop table statistics and the file layout optimizations they inform."""
