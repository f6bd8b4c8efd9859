"""Named jobs, each a function of ``(spark, location)`` returning a DataFrame."""

from __future__ import annotations

from ledgerlens.plans import balance_jobs, entity_jobs, exchange_jobs, log_pages, maintenance_jobs, quality_jobs, summary_jobs, webhook_jobs

JOBS = {
    "period_anchors": balance_jobs.period_anchors,
    "latest_balances": balance_jobs.latest_balances,
    "total_balance": balance_jobs.total_balance,
    "day_close": balance_jobs.day_close,
    "month_open": balance_jobs.month_open,
    "year_open": balance_jobs.year_open,
    "day_baseline": balance_jobs.day_baseline,
    "month_baseline": balance_jobs.month_baseline,
    "year_baseline": balance_jobs.year_baseline,
    "active_balances": balance_jobs.active_balances,
    "recent_balances": balance_jobs.recent_balances,
    "equity_metrics": balance_jobs.equity_metrics,
    "user_period_returns": balance_jobs.user_period_returns,
    "user_profiles": entity_jobs.user_profiles,
    "users_by_email": entity_jobs.users_by_email,
    "active_accounts": entity_jobs.active_accounts,
    "inactive_accounts": entity_jobs.inactive_accounts,
    "accounts_with_status": entity_jobs.accounts_with_status,
    "list_users": entity_jobs.list_users,
    "webhook_stats": webhook_jobs.webhook_stats,
    "webhook_page": webhook_jobs.webhook_page,
    "webhooks_by_source": webhook_jobs.webhooks_by_source,
    "failed_webhooks": webhook_jobs.failed_webhooks,
    "webhooks_between": webhook_jobs.webhooks_between,
    "deep_webhook_page": log_pages.deep_webhook_page,
    "score_alerts": webhook_jobs.score_alerts,
    "classify_responses": exchange_jobs.classify_responses,
    "price_ticks": exchange_jobs.price_ticks,
    "spot_accounts": exchange_jobs.spot_accounts,
    "spot_holdings": exchange_jobs.spot_holdings,
    "margin_holdings": exchange_jobs.margin_holdings,
    "value_accounts": exchange_jobs.value_accounts,
    "account_capabilities": exchange_jobs.account_capabilities,
    "live_total": exchange_jobs.live_total,
    "mark_positions": exchange_jobs.mark_positions,
    "load_validated_tables": quality_jobs.load_validated_tables,
    "check_keys": quality_jobs.check_keys,
    "check_bot_links": quality_jobs.check_bot_links,
    "insert_users": maintenance_jobs.insert_users,
    "update_users": maintenance_jobs.update_users,
    "delete_users": maintenance_jobs.delete_users,
    "upsert_accounts": maintenance_jobs.upsert_accounts,
    "replace_accounts": maintenance_jobs.replace_accounts,
    "patch_accounts": maintenance_jobs.patch_accounts,
    "deactivate_accounts": maintenance_jobs.deactivate_accounts,
    "apply_account_changes": maintenance_jobs.apply_account_changes,
    "purge_expired_rows": maintenance_jobs.purge_expired_rows,
    "insert_bots": maintenance_jobs.insert_bots,
    "update_bots": maintenance_jobs.update_bots,
    "set_bot_status": maintenance_jobs.set_bot_status,
    "delete_bots": maintenance_jobs.delete_bots,
    "bot_stats": entity_jobs.bot_stats,
    "fleet_metrics": entity_jobs.fleet_metrics,
    "bots_with_accounts": entity_jobs.bots_with_accounts,
    "maintain_user_equity": summary_jobs.maintain_user_equity,
    "requested_user_bots": entity_jobs.requested_user_bots,
}
