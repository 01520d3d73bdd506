"""Parse landed downloads into typed rows. Downloading happens outside the library."""
