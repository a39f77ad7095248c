"""Change history that the merge does not retain: case revisions and the resulting restatements."""
