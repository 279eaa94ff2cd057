"""Exchange-rate snapshots, change cards and currency conversion."""
