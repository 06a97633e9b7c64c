"""Reports for the dashboard and for currency conversion."""
