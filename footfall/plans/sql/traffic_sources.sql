SELECT * EXCLUDE (channel_group) FROM $channel_groups
