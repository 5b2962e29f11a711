"""The data work of the service as DataFrame functions."""
