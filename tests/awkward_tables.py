"""Small input tables in which nearly every value is an edge case.

All ids, names and labels are synthetic, and many are intentionally malformed. The value pools are small, so
every table contains duplicate keys with conflicting values.
"""

import random
from datetime import timedelta

from tests.support import BASE_TIMESTAMP

CAMPAIGN_NAMES = [
    *("", " ", "x||", "campaign_", "plain", "Plain", "plain ", "plaín", "xNARAx"),
    *("春の街", "😀 sale", "two\nlines"),
    *(
        "cm7-a",
        "CM007-b",
        "cm8-z_9_30_G_meals_vid_Ret_cpm_fr_t",
        "cm9-c",
        "cm0-d",
        "cm000-e",
        "cm55-unlisted",
    ),
    *(
        "cm6000000001-big",
        "cm99999999999999999999-huge",
        "cm-7",
        " cm7-padded",
        "cm٧-digit",
        "cm9-q_1_2_g_p_a_acq",
    ),
    *(
        "g_1_20_US-X_rider_vid_ret_cpc_en_t1_more",
        "g_1_-1",
        "g_1_2x",
        "g_US_2",
        "_1_2________",
        "g_1_002",
    ),
    *(
        "g_1_2\n",
        "g\n_1_3",
        "g_1_1234567890",
        "g_2_3_a_b_c_OTHERS",
        "g_2_3_a_b_c_others",
        "g_2_3_a_b_c_bogus",
    ),
    *(
        "g_2_3_a_b_c_Late",
        "a>b>driver>ban>x>country-3>city-2",
        "a>CITY-44",
        "a>b>c>d>e>country>city--1",
    ),
    "p_3_4_g>b>meals>nat>x>country-8>city-9",
]
TRACKING_TEMPLATES = ["{}"] * 6 + [
    "a||{}",
    "a||{}||z",
    "a|||{}",
    "utm_campaign_{}",
    "a||campaign_{}campaign_z",
    "Campaign_{}",
]
TEXT_IDS = [
    *"1239",
    "10",
    " 2 ",
    "002",
    "+3",
    "3.7",
    "3.",
    ".3",
    "1e0",
    "1,2",
    "-1",
    "",
    "\t1",
    "4294967297",
]
OBJECTIVES = ["Acq", "ACQ", "ret", " ret", "", "Others", "Reactivación"]
NETWORKS = """AdWords bing Facebook facebook fetchme FETCHME initiativeradio initiativetv initiativeooh inmobi
    inmobi-additional mytarget yahoogemini yandex twitter jobcasedigital mailru latamoffline omddigital apple
    doubleclickbidmanager impactradius clickcast ClickCast yahoojp naver forward3d the_trade_desk admarketplace
    omdcinema omdprint press mediamath Jampp""".split() + [
    "bing ",
    "",
]
PUBLISHERS = "twitter,Twitter,youtube,Yahoo Ad Manager,Smartly.io,LocalTV,missing_publisher,g,".split(
    ","
)
FEEDS = [
    "ZipRecruiter-a",
    "jobs2careers",
    "forward3d-brand",
    "Forward3d-nonbrand",
    "forward3d-display",
    "tsp",
    "",
]
AD_GROUPS = ["Search", "search", "Display", "JobBoards", "MASS-MEDIA", ""]
SUB_GROUPS = ["brand", "DRIVER", "NON-BRAND", "été  LOCAL", " ", ""]
SUBCHANNELS = """ironsource-global TSP radio cityradio tv LocalTV tvradio youtube ynative Jampp liftoff smartly.io
    missing_subchannel ÉCOLE""".split() + [
    "Yahoo Ad Manager",
    " ",
    "",
]
CHANNELS = "JobBoards Search-Brand Search-Driver MASS-MEDIA Dost R2D Organic Referral Offline Social".split() + [
    ""
]
GROUPS = """Paid paid Organic Partner_account Polymorph Other_Promo HQ_Marketing_Promo Promo DSR Referral R2D
    Offline Dost""".split() + [
    ""
]
REGIONS = ["APACX", "APACX", "EMEA", "emea", "LATAM", ""]
ENTITY_IDS = [f"p{number}" for number in range(150)] + ["P1", ""]

# Day offsets from January 1 straddle week, month and 30-day boundaries; delays straddle the 24-hour boundary.
DAY_OFFSETS = [0, 6, 7, 30, 31, 60, 151, 152, 166, 167, 170]
TIME_OFFSETS = [timedelta(0), timedelta(microseconds=-1), timedelta(hours=13)]
DELAYS = [
    timedelta(seconds=-1.5),
    timedelta(0),
    timedelta(hours=24),
    timedelta(hours=24, microseconds=1),
]


def generate_edge_case_tables(seed):
    """Generate records for all seven input tables, with some duplicates. Any value but ``loaded_ts`` may be null."""
    rng = random.Random(seed)

    def generate_records(count, **pools):
        records = [
            {
                name: None if rng.random() < 0.1 else rng.choice(pool)
                for name, pool in pools.items()
            }
            for _ in range(count)
        ]
        records += rng.sample(records, count // 10)
        return [
            record
            | {
                "loaded_ts": (record.get("event_ts") or rng.choice(timestamps))
                + rng.choice(DELAYS)
            }
            for record in records
        ]

    timestamps = [
        BASE_TIMESTAMP + timedelta(days=days) + offset
        for days in DAY_OFFSETS
        for offset in TIME_OFFSETS
    ]
    tracking_names = [
        template.format(name)
        for template in TRACKING_TEMPLATES
        for name in CAMPAIGN_NAMES
    ]
    ads = generate_records(
        900,
        ad_id=range(300),
        campaign_name=[
            *CAMPAIGN_NAMES[::2],
            "xNARAx",
            *(f"ad only {number}" for number in range(150)),
        ],
        country_id=TEXT_IDS,
        city_id=TEXT_IDS,
        product_name=["rider", "Rider", "DRIVER", "driver ", "meals"],
        billing_type=["CPC", "cpc", " "],
        os_targeted=["ios", "😀", "ｉ"],
        objective_name=OBJECTIVES,
        publisher_name=PUBLISHERS,
        channel_name=NETWORKS,
        source=FEEDS,
        channel_group=AD_GROUPS,
        channel_sub_group=SUB_GROUPS,
    )
    return {
        "ads": [
            *ads,
            {
                "objective_name": "late",
                "loaded_ts": BASE_TIMESTAMP + timedelta(days=170),
            },
        ],
        "attribution": generate_records(
            2000,
            entity_id=ENTITY_IDS,
            entity_type=[
                "rider",
                "Rider",
                "driver",
                "DRIVER",
                "eater",
                "Eater",
                "rider ",
            ],
            event_uuid=[f"e{number}" for number in range(200)] + ["p1", ""],
            event_type=["Signup", "Signup", "Signup", "Order", "FirstOrder", "signup"],
            attribution_type=["lca", "lca", "lca", "lca", "LCA", "fca"],
            campaign_name=tracking_names,
            campaign_tag=tracking_names,
            sub_channel=SUBCHANNELS,
            channel=CHANNELS,
            channel_group=GROUPS,
            event_ts=timestamps,
        ),
        "managed_campaigns": generate_records(
            16,
            id=[0, 7, 8, 9, 9, -7, 12, 6000000001],
            sub_channel=["fb", "G"],
            country_id=[1, 2],
            city_id=[1, 2, -1],
            product=["rider"],
            platform=["ios", ""],
            objective=["acq", "bogus", "Late", ""],
            bid_type=["cpi"],
            language=["en", ""],
        ),
        "riders": generate_records(160, user_uuid=ENTITY_IDS, signup_city_id=range(12)),
        "drivers": generate_records(
            160, driver_uuid=ENTITY_IDS, signup_city_id=range(12)
        ),
        "cities": generate_records(
            20,
            city_id=range(-1, 10),
            country_id=range(1, 11),
            mega_region=[*REGIONS, None, None],
        ),
        "warehouse_cities": generate_records(
            12, city_id=range(8), mega_region=[*REGIONS, "OCEANIA", "100%s"]
        ),
    }
