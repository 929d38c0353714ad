-- same rows as dedupe_trips
