"""Analyses of the common tables. They return data for plotting and do not render plots."""
