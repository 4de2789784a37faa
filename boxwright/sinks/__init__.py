"""Output writers. Existing output is never deleted or overwritten: a new version supersedes it once complete."""
