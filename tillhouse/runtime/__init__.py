"""What every job needs around it: a session, shared working folders and a way to run actions together."""
