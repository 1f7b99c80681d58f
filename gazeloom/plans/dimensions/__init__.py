"""Jobs that derive subjects, administrations, stimuli and trials from lab logs and trial lists."""
