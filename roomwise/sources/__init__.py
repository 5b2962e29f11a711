"""Readers for the service's inputs. Every reader takes its location as an argument."""
