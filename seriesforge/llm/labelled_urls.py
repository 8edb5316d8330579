"""A small URL table labelled by hand: what a text corpus wants to read and what it does not.

All hosts are invented.  They show how such sites tend to name themselves.
"""

#: Encyclopedias, news, science, documentation, schools, public bodies, clubs, firms and personal pages.
ALLOW = """
www.cityhistory.org/wiki/old-town-bridge
en.openencyclopedia.org/wiki/Photosynthesis
de.openencyclopedia.org/wiki/Fotosynthese
fr.openencyclopedia.org/wiki/Moyen_Age
news.dailyherald.com/world/2021/05/election-results
www.dailyherald.com/science/new-telescope
www.morningpost.net/news/local/school-opens
www.morningpost.net/opinion/letters-to-the-editor
blog.gardendiary.net/2019/03/planting-tomatoes
blog.quietreader.com/2020/11/book-review
www.stateuniversity.edu/physics/lectures/optics
library.stateuniversity.edu/catalog/maps
math.northcollege.edu/courses/algebra/notes
www.northcollege.edu/research/climate
docs.fastparser.io/guide/getting-started
docs.fastparser.io/reference/functions
docs.mapkit.dev/tutorial/layers
www.mapkit.dev/blog/release-notes
forum.woodworkers.org/thread/sharpening-chisels
forum.birdwatch.org/thread/spring-migration
www.birdwatch.org/species/heron
museum.harbortown.gov/exhibits/ships
www.harbortown.gov/council/minutes/2018
health.countyoffice.gov/vaccination/schedule
www.countyoffice.gov/education/schools
www.recipekitchen.com/recipes/lentil-soup
www.recipekitchen.com/articles/baking-bread
www.travelnotes.net/articles/hiking-in-the-alps
www.travelnotes.net/guides/train-journeys
journal.marinebiology.org/articles/coral-reefs
journal.marinebiology.org/issue/12/article/3
www.chessclub.org/history/openings
www.chessclub.org/lessons/endgame
archive.folkmusic.org/songs/ballads
archive.folkmusic.org/interviews/fiddlers
www.programmingnotes.net/articles/sorting-algorithms
www.programmingnotes.net/questions/1034/parse-a-date
help.mailserver.io/docs/configuration
www.astronomyclub.org/observing/planets
www.astronomyclub.org/news/eclipse
www.historyofscience.edu/essays/newton
www.villageschool.edu/library/reading-list
weather.publicradio.org/news/storms
www.publicradio.org/interviews/author
www.lawreview.edu/articles/constitution
www.openlibrary-notes.org/books/poetry
www.cyclingdiary.com/blog/mountain-roads
www.physicsforum.net/questions/gravity
www.languagelearning.org/lessons/spanish-verbs
www.languagelearning.org/articles/grammar
www.hillandson.com/en/412
www.hillandson.com/de/77.html
blog.tollerfield.com/en/1530
blog.tollerfield.com/fr/98
m.berringtons.com/es/641.html
m.berringtons.com/en/20
ostermann.com/de/3307
ostermann.com/kontakt
lafontaine.com/fr/815.html
blog.moreauetfils.com/fr/66
www.ruizhermanos.com/es/1204
m.ruizhermanos.com/es/59
thornbury.com/en/9021.html
www.whitlock.com/about
tinsmith.com/en/7
m.thatcher.com/en/388
blog.weatherby.com/en/2764.html
www.norrington.com/products/lamps
hendersons.com/contact
www.kaltenbach.net/de/518
m.kaltenbach.net/de/4410.html
blog.thistledown.net/en/36
thistledown.net/en/7125
www.ellsworth.net/fr/290
m.ellsworth.net/es/1873
northton.net/en/642.html
www.tennanthall.net/archive/2014
blog.roussel.net/fr/5006
castellanos.net/es/31.html
www.anderton.com/team
m.heatherly.com/en/119
blog.stonehouse.com/en/8450
reinhardt.com/de/263.html
www.theodora.com/fr/4
m.southerton.net/en/971
wetherell.com/en/3318
blog.bennington.com/de/702
""".split()

#: Gambling, pills, adult, loans, fake prizes, cracked software, copied goods, link farms and trackers.
BLOCK = """
www.casino-palace.net/bonus/free-spins
casino-royal-bonus.com/slots
best-casino-online.biz/jackpot
www.lucky-slots-casino.info/win-big
mega-jackpot-slots.com/free-bonus
poker-bonus-online.com/win
www.online-poker-cash.biz/free-chips
bet-win-now.com/sports-betting/bonus
sports-betting-tips.biz/win-cash
www.crypto-casino-bet.top/bonus
cheap-pills-online.biz/buy-viagra
www.viagra-cialis-shop.com/buy-cheap
buy-cheap-meds.info/pills/no-prescription
pills-no-prescription.top/order
www.diet-pills-miracle.com/buy-now
hot-sexy-girls.xxx/free-cams
www.free-xxx-videos.com/porn
free-porn-tube.xxx/sexy/videos
adult-cams-live.com/sexy-girls
www.sexy-dating-tonight.com/free-join
payday-loans-fast.biz/cash-now
www.fast-cash-loans.com/apply-now
cheap-loans-online.info/instant-cash
bad-credit-cash-loans.top/apply
www.free-prize-winner.com/claim-now
free-iphone-giveaway.top/claim-prize
www.you-win-prize.info/claim
free-gift-cards-now.com/claim
cracked-software-download.net/keygen
www.free-keygen-crack.com/download-now
full-version-crack.top/free-download
warez-free-download.biz/crack
replica-watches-cheap.com/buy-now
www.cheap-replica-bags.biz/shop/buy
cheap-designer-shoes.top/buy/discount
www.discount-replica-shop.info/buy-cheap
make-money-fast-online.com/join-now
www.earn-cash-from-home.biz/join
get-rich-crypto-now.top/join-free
bitcoin-double-cash.com/free-money
seo-backlinks-cheap.com/buy-links
www.buy-followers-cheap.biz/order-now
best-seo-links-online.info/buy
click-track-ads.com/redirect/offer
www.ads-click-offer.net/redirect
popup-offer-click.top/track
hot-deals-click-now.biz/offer
free-spins-win-cash.com/claim-bonus
win-jackpot-now.top/free-spins
slots-bonus-free.biz/claim
www.grand-casino-club.com/en/214
m.casino-bonus-night.net/de/8801.html
blog.poker-win-big.com/en/57
free-slots-casino.com/fr/930
www.sports-bets-free.net/en/4402
m.buy-pills-cheap.com/es/76.html
cheap-meds-pills.net/en/1290
blog.diet-pills-cheap.com/fr/318
www.free-sexy-cams.com/en/605
m.xxx-porn-free.net/de/23
quick-cash-loans.com/en/7714.html
www.cheap-loans-now.net/es/160
free-prize-win.com/en/3051
m.replica-watches-buy.net/fr/489
""".split()
