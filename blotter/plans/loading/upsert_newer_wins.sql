SELECT * EXCLUDE (fate) FROM {merged_changes} WHERE fate <> 'removed'
