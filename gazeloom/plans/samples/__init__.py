"""Jobs that process raw gaze samples independently of an import."""
